"""Models of guest behaviour. Each stores evaluation metrics or fitted parameters alongside its output."""
