"""Models trained on events and human reviews."""
