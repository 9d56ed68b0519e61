"""functions of pitchcraft."""
