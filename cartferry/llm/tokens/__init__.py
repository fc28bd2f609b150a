"""Byte-level BPE as finite-state machines: encoding, decoding and counting tokens."""
