"""Stock reports: levels, turnover, and replenishment and transfer planning."""
