"""Reports on product assortment, customers, and basket changes over time."""
