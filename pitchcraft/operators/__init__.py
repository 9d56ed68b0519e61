"""operators of pitchcraft."""
