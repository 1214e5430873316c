"""Input readers: exported lines, scored rows, the model store listing and requests."""
