"""Revenue, pricing and customer reports."""
