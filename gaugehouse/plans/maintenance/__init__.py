"""Jobs that repair, compact and publish warehouse tables."""
