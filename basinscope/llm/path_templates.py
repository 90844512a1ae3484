"""Learning each host's tree of path templates, and how pure their labelled pages are, with built-in functions.

Numbers and identifiers in a path are generalised first, which gives its *shape*. Pages are counted by
host and shape, and the tree is then grown from these counts, level by level. A branch keeps its name if
it is a common only child, or if its labels differ significantly from those of its siblings. All other
branches merge into the wildcard "*", and so do their subtrees.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinscope.llm.frames import salted_join_groups
from basinscope.sources.scratch import materialize

# A run of at least 16 hexadecimal digits and dashes, such as a digest or a UUID.
IDENTIFIER_PATTERN = "[0-9a-fA-F][0-9a-fA-F-]{15,}"
NUMBER_PATTERN = "[0-9]+"
COUNT_COLUMNS = ("pages", "labelled", "good")


def path_shape(path: Column, max_depth: int) -> Column:
    """A path's segments with "{id}" for identifiers and "{n}" for numbers. Those from `max_depth` on count as one."""
    general = F.regexp_replace(
        F.regexp_replace(path, IDENTIFIER_PATTERN, "{id}"), NUMBER_PATTERN, "{n}"
    )
    return F.array_remove(F.split(F.btrim(general, F.lit("/")), "/+", max_depth), "")


def learn_templates(
    pages: DataFrame, min_support: int = 5, min_z: float = 3.0, smoothing: float = 10.0
) -> DataFrame:
    """From pages (`host`, `shape`, `label`), the `template`, its `purity` and the `size` of each host and shape.

    A label is true for a good page and null for an unlabelled one. The purity is the share of good labels,
    after adding `smoothing` labels of the whole corpus' purity; a template without any label has none.
    A branch needs `min_support` pages or labels to keep its name, and a z-score of `min_z` to differ.
    """
    counts = [
        F.count("*").alias("pages"),
        F.count("label").alias("labelled"),
        F.count_if("label").alias("good"),
    ]
    shapes = materialize(
        pages.groupBy("host", "shape").agg(*counts).withColumn("template", F.lit("")),
        "shapes",
    )
    depth, labelled, good = shapes.agg(
        F.max(F.size("shape")), F.sum("labelled"), F.sum("good")
    ).first()
    for level in range(depth or 0):
        shapes = materialize(
            _extend_templates(shapes, level, min_support, min_z), "shapes"
        )

    overall = good / labelled if labelled else 1.0
    purity = F.when(
        F.sum("labelled") > 0,
        (F.sum("good") + smoothing * overall) / (F.sum("labelled") + smoothing),
    )
    templates = shapes.groupBy("host", "template").agg(
        F.count("*").alias("size"), purity.alias("purity")
    )
    learned = salted_join_groups(
        shapes, templates, ["host", "template"], "shape"
    ).selectExpr(
        "host",
        "shape",
        "pages AS size",
        "if(template = '', '/', template) AS template",
        "purity",
    )
    return materialize(learned, "templates")


def _extend_templates(
    shapes: DataFrame, level: int, min_support: int, min_z: float
) -> DataFrame:
    """Extend each shape's template by the segment at `level`, or by the wildcard."""
    node = ["host", "template"]
    branch = ["host", "template", "segment"]
    rows = shapes.withColumn("segment", F.get("shape", level))
    growing = rows.filter(F.col("segment").isNotNull())
    branches = growing.groupBy(branch).agg(
        F.count("*").alias("shapes"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    branches = materialize(branches, "branches")
    nodes = branches.groupBy(node).agg(
        F.count("*").alias("size"),
        F.sum("labelled").alias("node_labelled"),
        F.sum("good").alias("node_good"),
    )

    # The two-proportion z-test of a branch against its siblings taken together.
    own = F.col("labelled")
    others = F.col("node_labelled") - F.col("labelled")
    pooled = F.try_divide("node_good", "node_labelled")
    gap = F.try_divide("good", own) - F.try_divide(
        F.col("node_good") - F.col("good"), others
    )
    variance = (
        pooled
        * (1 - pooled)
        * (F.try_divide(F.lit(1), own) + F.try_divide(F.lit(1), others))
    )
    differs = (F.least(own, others) >= min_support) & (gap * gap > min_z**2 * variance)
    fixed = (F.col("size") == 1) & (F.col("pages") >= min_support)
    named = (
        salted_join_groups(branches, nodes, node, "segment")
        .filter(fixed | differs)
        .selectExpr(*branch, "shapes AS size")
    )

    step = F.when(F.col("size").isNotNull(), F.col("segment")).otherwise("*")
    grown = salted_join_groups(
        growing, materialize(named, "branches"), branch, "shape", "left"
    )
    grown = grown.withColumn("template", F.concat_ws("/", "template", step))
    return grown.select(shapes.columns).unionByName(
        rows.filter(F.col("segment").isNull()).select(shapes.columns)
    )
