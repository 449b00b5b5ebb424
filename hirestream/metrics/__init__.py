"""The three application metrics, their change streams and the dashboard that shows them."""
