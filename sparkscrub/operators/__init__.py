"""DataFrame-in, DataFrame-out operators built from :mod:`sparkscrub.functions`."""

from sparkscrub.operators.columns import (
    cast_numeric_strings, clean_numeric, drop_columns, drop_constant_columns, drop_sparse_columns,
    normalize_missing, prepare_label, reorder_columns, widen_integers,
)
from sparkscrub.operators.dates import normalize_datetimes, split_datetime, split_timestamps
from sparkscrub.operators.encode import encode_categories, index_with_labels
from sparkscrub.operators.impute import column_means, column_modes, impute_categories, impute_mean, label_counts
from sparkscrub.operators.profile import (
    approx_distinct_profile, approx_top_labels, classify_columns, profile_columns, sample_skew_profile, constant_flags, detect_datetime_columns, detect_dirty_numeric,
    detect_numeric_strings, detect_skewed_columns, detect_url_columns, profile_constant, profile_missing,
)
from sparkscrub.operators.rows import head_sample, number_rows
from sparkscrub.operators.skew import boxcox_transform, log_transform, reduce_skew, shift_positive
from sparkscrub.operators.text import (
    clean_urls, id_variant_groups, normalize_ids, normalize_text_columns, squeeze_repeat_columns, url_groups,
)
