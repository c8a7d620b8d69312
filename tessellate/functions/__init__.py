"""Column-expression building blocks shared by the readers and operators."""
