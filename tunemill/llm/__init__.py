"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Its operators read only their documented input
columns, so extra columns never collide with their internal ones.
"""
