"""Reports on orders, carts, buyers and product relationships."""
