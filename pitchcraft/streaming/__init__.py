"""streaming of pitchcraft."""
