"""Cash flow, payer and cost analytics. Each payment is counted once in this package."""
