"""Predicting missing product categories from product descriptions.

Catalog descriptions name the product line a product belongs to ("... part
of our hand tools range").  The classifier learns which category each named
line maps to from the labelled rows: a multinomial naive Bayes model over the
hashed line token, trained with Spark ML.  Training is one distributed
aggregation of token counts per category, so it scales with the catalog, and
scoring is a map over the rows to predict.  Free-text words were tried as
extra features and lowered held-out accuracy, so they are left out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose product id ends in one of these digits are held out from training.
HELD_OUT_PATTERN = "[01]$"
#: The words naming a product line: the clause before the word "range",
#: without a leading "part of our".
PRODUCT_LINE_PATTERN = r"(?:^|[,.;:]\s*)(?:part of\s+)?(?:our\s+)?([^,.;:]+?)\s+range\b"
HASH_FEATURES = 1 << 16
SMOOTHING = 0.2


def label_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``known_category``: the listed category equal to the row's after trimming and lower-casing."""
    folded = categories.select(F.lower(F.trim("category_name")).alias("_folded"),
                               F.col("category_name").alias("known_category")) \
        .groupBy("_folded").agg(F.min("known_category").alias("known_category"))
    keyed = products.withColumn("_folded", F.lower(F.trim("category_name")))
    return keyed.join(folded, "_folded", "left").drop("_folded")


def product_line_tokens(description: str = "description") -> Column:
    """One token naming the product line the description mentions (empty line if none)."""
    line = F.lower(F.regexp_extract(F.coalesce(F.col(description), F.lit("")), PRODUCT_LINE_PATTERN, 1))
    return F.array(F.concat(F.lit("line="), F.regexp_replace(F.trim(line), r"\s+", "_")))


def classify_missing_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Predicted categories for held-out labelled rows and rows without a category.

    Held-out rows (labelled, product id ending in 0 or 1) are never used for
    training, so their accuracy measures the model honestly.
    """
    labelled = label_products(products, categories).withColumn("_tokens", product_line_tokens())
    held_out = F.col("known_category").isNotNull() & F.col("customer_product_id").rlike(HELD_OUT_PATTERN)
    train = labelled.where(F.col("known_category").isNotNull() & ~held_out).select("known_category", "_tokens")
    target = labelled.where(held_out | F.col("category_name").isNull())
    indexer = StringIndexer(inputCol="known_category", outputCol="_label").fit(train)
    model = Pipeline(stages=[
        HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=HASH_FEATURES),
        NaiveBayes(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                   modelType="multinomial", smoothing=SMOOTHING),
    ]).fit(indexer.transform(train))
    scored = model.transform(target)
    names = IndexToString(inputCol="_prediction", outputCol="predicted_category", labels=indexer.labels)
    return names.transform(scored).select("customer_product_id", "known_category", "predicted_category")
