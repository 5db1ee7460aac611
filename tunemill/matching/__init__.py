"""Entity resolution for songs and artists across different ids and spellings."""
