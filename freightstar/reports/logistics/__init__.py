"""On-time delivery, transit time and order fulfilment reports."""
