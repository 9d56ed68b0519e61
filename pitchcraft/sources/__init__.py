"""sources of pitchcraft."""
