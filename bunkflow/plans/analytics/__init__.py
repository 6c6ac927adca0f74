"""Analytics jobs for beds, guests, services and the networks between them."""
