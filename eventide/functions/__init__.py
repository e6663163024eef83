"""Column-level helpers: fixed-schema line parsing, the single-space tokenizer, event time and window labels."""
