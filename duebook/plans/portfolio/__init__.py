"""Per-run portfolio reports for collection managers: resolution, risk and call lists."""
