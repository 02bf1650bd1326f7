"""Sales reports over the current deals: trends, breakdowns, owners and companies."""
