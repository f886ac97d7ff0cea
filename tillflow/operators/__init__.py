"""DataFrame-to-DataFrame operators over transaction and bus tables."""
