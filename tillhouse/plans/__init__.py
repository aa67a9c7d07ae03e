"""Multi-step jobs that load, rebuild and maintain warehouse tables."""
