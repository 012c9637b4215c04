"""Post-to-track matching and match quality evaluation."""
