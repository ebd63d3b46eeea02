"""The modelling run: one modelling table, three fitted classifiers and their metrics,
kept in the shared folder and reused by every model-dependent query.

Artifacts live under ``<spark.checkpoint.dir>/delaylens/models/<fingerprint>`` where the
fingerprint covers the input files (path, size, modification time) and the settings, so
changed data or settings never reuse stale models. Each stage writes a completion marker
last; an interrupted stage is simply redone.
"""

from __future__ import annotations

import hashlib
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylens.operators import features, joins, models, sampling
from delaylens.operators.boosting import BoostedTrees
from delaylens.operators.calibration import fit_calibration
from delaylens.operators.evaluation import roc_auc
from delaylens.operators.forests import Forest
from delaylens.operators.linear import LogisticModel
from delaylens.session import MODEL_TAG_CONF, path_exists, shared_dir
from delaylens.sources.tables import read_table

BUSINESS = ["shipment_id", "supplier_id", "transport_mode", "order_value", "expected_days", "is_delayed", "delay_days"]
MODEL_CLASSES = {
    "random_forest": PipelineModel,
    "gradient_boosting": BoostedTrees,
    "logistic_regression": LogisticModel,
    models.DAYS_LATE: Forest,
}
MARKER = "_DELAYLENS_COMPLETE"
# Changes with the form in which models are saved, so that older ones aren't read.
SAVED_FORM = 2

# Models, vocabularies and scaler statistics already read in this process, by path. They
# are small driver-side artifacts; reading a 200-tree forest back costs seconds.
_LOADED: dict[str, object] = {}


def _cached(path: str, load):
    if path not in _LOADED:
        _LOADED[path] = load(path)
    return _LOADED[path]


def _file_signature(spark: SparkSession, path: str) -> list:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return [path, None]
    out = []
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        st = it.next()
        out.append([st.getPath().toString(), st.getLen(), st.getModificationTime()])
    return sorted(out)


def fingerprint(spark: SparkSession, tables_dir: str, settings: models.ModelSettings,
                tables=("shipments", "suppliers", "routes")) -> str:
    sig = {t: _file_signature(spark, f"{tables_dir.rstrip('/')}/{t}.parquet") for t in tables}
    sig["settings"], sig["form"] = asdict(settings), SAVED_FORM
    sig["tag"] = spark.conf.get(MODEL_TAG_CONF, "")
    return hashlib.sha256(json.dumps(sig, sort_keys=True, default=str).encode()).hexdigest()[:20]


def _done(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/{MARKER}")


def _mark(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([(1,)], "done int").coalesce(1).write.mode("overwrite").parquet(f"{path}/{MARKER}")


def modelling_frame(enriched: DataFrame, encoder: PipelineModel) -> DataFrame:
    """Modelling rows with business columns, the 19 features and ``label``."""
    rows = features.modelling_rows(enriched)
    rows = rows.withColumns({f"_b_{c}": F.col(c) for c in BUSINESS})
    feats = features.feature_columns(rows, encoder)
    return feats.select(
        *[F.col(f"_b_{c}").alias(c) for c in BUSINESS],
        F.array(*features.FEATURES).alias("features"),
        F.col("is_delayed").alias("label"),
    )


def split_frame(frame: DataFrame, seed: int, folds: int) -> DataFrame:
    """The modelling frame with ``is_test``, ``fold`` and its hash order ``_h1, _h2``."""
    return sampling.stratified_split(frame, seed=seed, folds=folds, keep_hash=True)


@dataclass
class ModelRun:
    """Artifacts of one modelling run over one set of input tables."""

    spark: SparkSession
    tables_dir: str
    root: str
    settings: models.ModelSettings

    # --- stage 1: modelling table, vocabularies, scaler ---------------------------------
    def prepare(self) -> None:
        if _done(self.spark, f"{self.root}/table"):
            return
        sh, su, r = (read_table(self.spark, self.tables_dir, t) for t in ("shipments", "suppliers", "routes"))
        # The join is written once; vocabularies, counts and ranks all read it from there.
        features.modelling_rows(joins.enrich_shipments(sh, su, r)).write.mode("overwrite").parquet(f"{self.root}/joined")
        joined = self.spark.read.parquet(f"{self.root}/joined")
        encoder = features.category_encoder().fit(joined)
        encoder.write().overwrite().save(f"{self.root}/encoder")
        split = split_frame(modelling_frame(joined, encoder), self.settings.seed, self.settings.folds)
        split.write.mode("overwrite").parquet(f"{self.root}/table")
        table = self.spark.read.parquet(f"{self.root}/table")
        train = table.where(~F.col("is_test")).select("features")
        sampling.standardize(train).write.mode("overwrite").parquet(f"{self.root}/scaler")
        _mark(self.spark, f"{self.root}/table")

    @property
    def encoder(self) -> PipelineModel:
        self.prepare()
        return _cached(f"{self.root}/encoder", PipelineModel.load)

    @property
    def scaler(self) -> dict:
        self.prepare()

        def load(path):
            return {r.feature: (r.mean, r.scale) for r in self.spark.read.parquet(path).collect()}

        return _cached(f"{self.root}/scaler", load)

    def scaler_table(self) -> DataFrame:
        self.prepare()
        return self.spark.read.parquet(f"{self.root}/scaler").orderBy("position")

    def table(self) -> DataFrame:
        """The assembled modelling table (raw and standardised vectors)."""
        self.prepare()
        return models.assemble(self.spark.read.parquet(f"{self.root}/table"), self.scaler)

    # --- stage 2: the three fits and their holdout AUC ------------------------------------
    def fit(self, name: str) -> None:
        """Fit one model, unless it has been fitted before."""
        if not _done(self.spark, f"{self.root}/fits/{name}"):
            train = self.table().where(~F.col("is_test"))
            models.fit(name, train, self.settings).write().overwrite().save(f"{self.root}/models/{name}")
            _mark(self.spark, f"{self.root}/fits/{name}")

    def model(self, name: str):
        self.fit(name)
        return _cached(f"{self.root}/models/{name}", MODEL_CLASSES[name].load)

    def holdout_auc(self) -> DataFrame:
        """Holdout AUC of all three classifiers, fitted side by side."""
        path = f"{self.root}/holdout_auc"
        if not _done(self.spark, path):
            self.prepare()
            with ThreadPoolExecutor(max_workers=3) as pool:
                list(pool.map(self.fit, models.MODEL_NAMES))
            scores = [
                self.scored_test(n).select(F.lit(n).alias("model"), "label", "delay_probability")
                for n in models.MODEL_NAMES
            ]
            union = scores[0].unionByName(scores[1]).unionByName(scores[2])
            roc_auc(union, label="label", keys=["model"]).write.mode("overwrite").parquet(path)
            _mark(self.spark, path)
        return self.spark.read.parquet(path)

    def best_name(self, select_by: str = "auc") -> str:
        """The best model by holdout AUC or, after cross-validation, by ``cv_auc``."""
        if select_by != "auc":
            return self.compare(select_by).where("is_best").first().model

        def load(path):
            metrics = self.holdout_auc().withColumn("cv_auc", F.lit(None).cast("double"))
            return models.pick_best(metrics).where("is_best").first().model

        return _cached(f"{self.root}/holdout_auc#best", load)

    def best_model(self):
        return self.model(self.best_name())

    # --- stage 3: cross-validation ---------------------------------------------------------
    def cross_validate(self) -> DataFrame:
        path = f"{self.root}/cv"
        if not _done(self.spark, path):
            table = self.table().where(~F.col("is_test"))
            models.cross_validate(table, self.settings).write.mode("overwrite").parquet(f"{path}/data")
            _mark(self.spark, path)
        return self.spark.read.parquet(f"{path}/data")

    def compare(self, select_by: str = "auc") -> DataFrame:
        metrics = self.holdout_auc().join(self.cross_validate(), "model")
        return models.pick_best(metrics.select("model", "auc", "cv_auc"), select_by)

    # --- scoring ---------------------------------------------------------------------------
    def scored_test(self, name: str | None = None) -> DataFrame:
        """Holdout rows scored by ``name`` (default: the best model)."""
        name = name or self.best_name()
        test = self.table().where(F.col("is_test"))
        return models.score(self.model(name), test)

    def calibration(self) -> IsotonicRegressionModel:
        """The calibration of the best model on the holdout, kept for scoring later shipments."""
        path = f"{self.root}/calibration"
        if not _done(self.spark, path):
            fit_calibration(self.scored_test()).write().overwrite().save(f"{path}/model")
            _mark(self.spark, path)
        return _cached(f"{path}/model", IsotonicRegressionModel.load)


def model_run(spark: SparkSession, tables_dir: str, settings: models.ModelSettings | None = None) -> ModelRun:
    """The modelling run for ``tables_dir``, reusing artifacts already in the shared folder."""
    settings = settings or models.ModelSettings()
    root = f"{shared_dir(spark)}/delaylens/models/{fingerprint(spark, tables_dir, settings)}"
    return ModelRun(spark, tables_dir, root, settings)
