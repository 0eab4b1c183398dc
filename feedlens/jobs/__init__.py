"""Job entry points that read raw inputs, write outputs and return a run report."""
