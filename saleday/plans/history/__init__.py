"""Change history for the catalogue, seller status and shop penalties."""
