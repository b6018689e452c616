"""Convert text to training sequences: tokenization, sequence packing and token file I/O."""
