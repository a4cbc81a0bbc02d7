"""Column functions: value encoders, image encoding and change-event envelopes."""
