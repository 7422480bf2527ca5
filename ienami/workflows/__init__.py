"""Multi-table warehouse loads and the workflow that orchestrates them."""
