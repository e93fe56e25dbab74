"""Row-level rules, written as Spark SQL expressions so they benefit from whole-stage codegen."""
