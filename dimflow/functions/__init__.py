"""Column-level helpers: key derivation, time formatting and the Avro codec."""
