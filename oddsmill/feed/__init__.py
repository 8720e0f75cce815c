"""Price feed processing: parse captured lines into messages, ticks and quotes."""
