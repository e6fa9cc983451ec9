"""Generic DataFrame operators with no domain logic for circuits, devices or cables."""
