"""The deals pipeline: from CRM extracts to staged and enriched deals, the sales marts and the snapshot."""
