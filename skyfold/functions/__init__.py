"""Column expressions: strict payload decoding, result encoding, documents."""
