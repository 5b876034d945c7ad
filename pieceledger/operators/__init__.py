"""DataFrame-to-DataFrame operators over deals, clients and snapshots."""
