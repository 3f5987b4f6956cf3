"""The reports and jobs: catalogue, CI and probe reliability, registry, insights, risk model."""
