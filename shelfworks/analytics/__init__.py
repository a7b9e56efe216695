"""Analytics jobs for authors, the catalogue, stock, reviews and their relationship graphs."""
