"""plans of pitchcraft."""
