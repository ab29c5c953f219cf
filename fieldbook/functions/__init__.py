"""Column expressions: name keys, category codes and derived measures.

Every helper returns a native ``Column`` so it compiles into the generated
code of the stage that uses it; none of them is a Python UDF.
"""
