"""Dashboard and planning metrics computed from ``SupplyChain`` views."""
