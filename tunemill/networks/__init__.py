"""Artist graph analyses: collaborations, audience overlap and listening transitions."""
