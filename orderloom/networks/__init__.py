"""Graph analytics for customers, suppliers and products."""
