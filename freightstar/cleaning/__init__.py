"""Raw table cleaning, strict upload parsing and label normalization."""
