"""Fitted recipes: ``pyspark.ml`` estimators and models with all state in Params."""

from sparkscrub.plans.auto import AutoPrepare
from sparkscrub.plans.estimators import (
    CategoryEncoder, ConstantColumnDropper, DateSplitter, MeanImputer, MissingTokens, ModeImputer, NestedFeatures, NumberCaster,
    ShiftLog, SkewReducer, SparseColumnDropper, SpellingCorrector, UrlCleaner,
)
from sparkscrub.plans.recipes import (
    apply_recipe, auto_clean_urls, drift_report, fitted_values, refresh_recipe, auto_correct_spelling, auto_fill_missing, auto_prepare, auto_reduce_skew,
    auto_split_dates, chain_steps, load_recipe, recipe_report, save_recipe,
)
from sparkscrub.plans.stages import (
    DropModel, EncodeModel, MeanFillModel, ModeFillModel, NestedModel, NullTokensModel, NumberCastModel, SelectModel, SkewModel,
    SpellingModel, SplitDatesModel, UrlKeyModel,
)
