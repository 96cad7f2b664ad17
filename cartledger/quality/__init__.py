"""Data quality checks that detect issues in deliveries and measure their impact on reports."""
