"""Owner-category classifier from on-chain behaviour.

Per-address features are aggregated from token transfers and DEX trades
(all distributed group-bys); a Spark ML random forest is trained on
labelled addresses (class-balanced weights) and scores every other active
sender. Labelled addresses whose first byte is below a cut-off are held
out of training so the model can be scored on them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.constants import ZERO_ADDRESS
from chainlens.functions.calendar import utc_day
from chainlens.functions.hexcodec import literal_bytes
from chainlens.plans.common import TRADE_ROW_KEY, TRANSFER_ROW_KEY, distinct_rows
from chainlens.session import materialize

CATEGORIES = ("exchange", "bridge", "fund", "market_maker", "bot", "individual")
TRAIN_PARTITIONS = 16


def _log1p(c):
    return F.log1p(F.coalesce(c, F.lit(0)).cast("double"))


def address_features(transfers: DataFrame, trades: DataFrame, chain: str = "ethereum") -> DataFrame:
    """One row per address seen on the chain, with numeric behaviour features."""
    zero = literal_bytes(ZERO_ADDRESS)
    rows = distinct_rows(transfers.filter(F.col("blockchain") == F.lit(chain)), TRANSFER_ROW_KEY,
                         "contract_address", "block_time", "from_address", "to_address", "amount_raw")
    amount = F.log10(F.col("amount_raw").cast("double") + F.lit(1.0))
    sent = rows.groupBy(F.col("from_address").alias("address")).agg(
        F.count(F.lit(1)).alias("sent"), F.count_distinct("to_address").alias("recipients"),
        F.count_distinct("contract_address").alias("tokens_sent"),
        F.count_distinct(utc_day(F.col("block_time"))).alias("send_days"),
        F.avg(amount).alias("avg_log_sent"), F.max(amount).alias("max_log_sent"),
        F.sum(F.when(F.col("to_address") == F.col("from_address"), 1).otherwise(0)).alias("self_transfers"),
        F.sum(F.when(F.col("to_address") == zero, 1).otherwise(0)).alias("burns"),
        F.count_distinct("tx_hash").alias("send_txs"),
        (F.max(F.unix_seconds("block_time")) - F.min(F.unix_seconds("block_time"))).alias("send_span"))
    received = rows.groupBy(F.col("to_address").alias("address")).agg(
        F.count(F.lit(1)).alias("received"), F.count_distinct("from_address").alias("senders"),
        F.count_distinct("contract_address").alias("tokens_received"),
        F.avg(amount).alias("avg_log_received"),
        F.sum(F.when(F.col("from_address") == zero, 1).otherwise(0)).alias("mints"))
    tr = distinct_rows(trades, TRADE_ROW_KEY, "tx_from", "token_pair", "project", "amount_usd", "block_time")
    traded = tr.groupBy(F.col("tx_from").alias("address")).agg(
        F.count(F.lit(1)).alias("trades"), F.count_distinct("token_pair").alias("trade_pairs"),
        F.count_distinct("blockchain").alias("trade_chains"), F.count_distinct("project").alias("trade_projects"),
        F.avg(F.log10(F.col("amount_usd") + F.lit(1.0))).alias("avg_log_usd"),
        F.count_distinct(utc_day(F.col("block_time"))).alias("trade_days"),
        F.count_distinct("tx_hash").alias("trade_txs"))
    feats = sent.join(received, "address", "full_outer").join(traded, "address", "left")
    numeric = [c for c in feats.columns if c != "address"]
    out = feats.select("address", *[_log1p(F.col(c)).alias(c) for c in numeric])
    return out.withColumns({
        "send_recv_ratio": F.col("sent") - F.col("received"),
        "fanout": F.col("recipients") - F.col("sent"),
        "fanin": F.col("senders") - F.col("received"),
    })


def address_category_model(transfers: DataFrame, trades: DataFrame, owners: DataFrame, chain: str = "ethereum",
                           holdout_below: int = 0x33, seed: int = 7, num_trees: int = 200,
                           max_depth: int = 8) -> DataFrame:
    """Predicted owner category and its probability for every active sender not used in training."""
    labels = (owners.filter(F.col("blockchain") == F.lit(chain)).groupBy("address")
              .agg(F.min("category").alias("category"), F.count_distinct("category").alias("_n"))
              .filter(F.col("_n") == 1).drop("_n"))
    first_byte = F.conv(F.substring(F.hex(F.col("address")), 1, 2), 16, 10).cast("int")
    feats = materialize(address_features(transfers, trades, chain), "address-features")
    feature_cols = [c for c in feats.columns if c != "address"]
    train = (labels.filter(first_byte >= F.lit(holdout_below)).join(feats, "address", "left")
             .fillna(0.0, subset=feature_cols))
    counts = {r["category"]: r["count"] for r in train.groupBy("category").count().collect()}
    total = sum(counts.values())
    weight = F.create_map(*[x for c, n in counts.items() for x in (F.lit(c), F.lit(total / (len(counts) * n)))])
    # The forest draws its samples by position, so rows are put in an order that does not depend on how they were stored.
    train = (train.withColumn("w", weight[F.col("category")])
             .repartition(TRAIN_PARTITIONS, "address").sortWithinPartitions("address"))
    indexer = StringIndexer(inputCol="category", outputCol="label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="w", numTrees=num_trees,
                                    maxDepth=max_depth, seed=seed, featureSubsetStrategy="sqrt")
    model = Pipeline(stages=[indexer, assembler, forest]).fit(train)
    names = model.stages[0].labels
    active = (transfers.filter(F.col("blockchain") == F.lit(chain)).select(F.col("from_address").alias("address"))
              .distinct()
              .join(train.select("address"), "address", "left_anti")
              .join(feats, "address", "left").fillna(0.0, subset=feature_cols))
    scored = model.transform(active).withColumn("_p", vector_to_array("probability"))
    label_names = F.array(*[F.lit(n) for n in names])
    return scored.select(
        "address",
        F.element_at(label_names, F.col("prediction").cast("int") + 1).alias("category"),
        F.array_max("_p").alias("probability"))
