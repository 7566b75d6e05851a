"""Models trained on order data: delays, comment sentiment and topics, and customer segments."""
