"""Reports on stores, products, prices and trends, computed from clean sales."""
