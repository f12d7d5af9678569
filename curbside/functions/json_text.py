"""Strict JSON parsing against a declared schema.

``from_json`` reports a malformed document and a type mismatch in the same way, and ignores
trailing content after the first object. The weather jobs must distinguish these cases, so the
text is parsed into a variant once and each field is extracted only if its JSON type matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

# The variant type required for each declared field type.
_VARIANT_TYPES = {"int": "BIGINT", "string": "STRING"}


def with_json_object(
    df: DataFrame,
    json_col: str,
    schema: StructType,
    output_col: str,
    *,
    any_value_as_text: bool = False,
) -> DataFrame:
    """Parse the JSON object in ``json_col`` into the struct column ``output_col``.

    The struct is null unless the input is exactly one well-formed object. Duplicate keys resolve
    to the last value; Spark supports this only through a session config, which this function
    enables. Missing and mistyped fields become null without affecting other fields. Array fields
    keep only their first element. With ``any_value_as_text``, string fields accept any value and
    hold its JSON text.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)

    def build_typed_expr(path: str, data_type: DataType) -> str:
        if isinstance(data_type, StructType):
            field_exprs = (
                f"{build_typed_expr(f'{path}.{f.name}', f.dataType)} AS `{f.name}`"
                for f in data_type
            )
            return f"struct({', '.join(field_exprs)})"
        if isinstance(data_type, ArrayType):
            return f"array({build_typed_expr(f'{path}[0]', data_type.elementType)})"
        if isinstance(data_type, DoubleType):
            # Only numeric values serialize to JSON text that casts to a double.
            return f"try_cast(to_json({extract(path)}) AS double)"
        value_expr = extract(path, data_type.simpleString())
        if any_value_as_text and isinstance(data_type, StringType):
            return value_expr
        expected_type = _VARIANT_TYPES[data_type.simpleString()]
        return f"if(schema_of_variant({extract(path)}) = '{expected_type}', {value_expr}, NULL)"

    def extract(path: str, target_type: str = "variant") -> str:
        return f"try_variant_get(`{output_col}`, '{path}', '{target_type}')"

    # The parser stops after one value, so wrap the input in an array and append its hash as a
    # sentinel. The input cannot contain its own hash, so the second element equals the sentinel
    # only if there is no trailing content.
    sentinel = F.xxhash64(json_col)
    parsed_array = F.try_parse_json(
        F.concat(F.lit("["), F.col(json_col), F.lit(","), sentinel, F.lit("]"))
    )
    is_single_value = F.expr(extract("$[1]", "bigint")) == sentinel
    return (
        df.withColumn(
            output_col, F.when(F.col(json_col).rlike(r"\A\s*\{"), parsed_array)
        ).withColumn(
            output_col,
            F.when(is_single_value, F.expr(build_typed_expr("$[0]", schema))),
        )
        # The generator blocks predicate pushdown, so each row is parsed only once.
        .withColumn(output_col, F.explode(F.array(output_col)))
    )
