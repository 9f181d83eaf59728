"""Jobs over person data: landing files, messages, and an SCD Type 2 dimension with its CDC feed."""
