"""Reports on orders, sales over time, products, customers, salespeople, prices and shipping."""
