"""Models of visitors, pages and sales, fitted to the warehouse tables."""
