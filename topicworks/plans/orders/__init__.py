"""Order pricing, payment matching and analytics."""
