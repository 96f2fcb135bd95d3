"""Query plans for the sales and inventory extracts and their dimensions."""
