"""Column names and model settings shared by the operators."""

# Raw post columns, in file order.
RAW_POST_COLUMNS = ["target", "id", "date", "flag", "author", "text"]
RAW_POSTS_DDL = "target INT, id BIGINT, date STRING, flag STRING, author STRING, text STRING"

# Numeric model features, in vector order.
NUMERIC_COLS = ["hour", "dayofweek", "char_count", "total_words", "num_exclaim"]

# Columns of a prepared post, in order.
PREPARED_COLUMNS = ["id", "hour", "dayofweek", "char_count", "total_words", "num_exclaim",
                    "clean_text", "label"]

TEXT_COL = "clean_text"
LABEL_COL = "label"
WEIGHT_COL = "class_weight"

# Feature hashing width and IDF cut-off of the shipped model.
NUM_BUCKETS = 1 << 16
MIN_DOC_FREQ = 5

# Logistic regression settings of the shipped model.
REG_PARAM = 0.1
ELASTIC_NET_PARAM = 0.0
MAX_ITER = 100
TOLERANCE = 1e-6

# Seed of the train/test split and of the exploration sample.
SPLIT_SEED = 44
TRAIN_FRACTION = 0.8
SAMPLE_FRACTION = 0.01
