"""DataFrame -> DataFrame building blocks. Each is lazy: it adds to the plan and runs nothing."""
