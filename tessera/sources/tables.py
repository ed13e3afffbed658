"""Declared schemas of the project's tables and a Parquet loader.

Reading with a declared schema keeps plans stable when files drift, lets
Catalyst prune columns and push filters into the scan, and avoids schema
inference passes over large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "click_log": "ip bigint, app int, device int, os int, channel int, click_time timestamp_ntz, "
                 "attributed_time timestamp_ntz, is_attributed smallint",
    "click_test": "click_id bigint, ip bigint, app int, device int, os int, channel int, "
                  "click_time timestamp_ntz",
    "county_months": "row_id string, cfips bigint, county string, state string, first_day_of_month date, "
                     "microbusiness_density double, active bigint",
    "counties": "cfips bigint, lng double, lat double, adults_2020 bigint, adults_2021 bigint",
    "comments": "id bigint, comment_text string, target double, severe_toxicity double, obscene double, "
                "identity_attack double, insult double, threat double, male double, female double, "
                "homosexual_gay_or_lesbian double, christian double, jewish double, muslim double, "
                "black double, white double, psychiatric_or_mental_illness double, "
                "identity_annotator_count int, toxicity_annotator_count int",
    "listings": "train_id bigint, name string, item_condition_id tinyint, category_name string, "
                "brand_name string, price double, shipping tinyint, item_description string",
    "pets": "pet_id string, rescuer_id string, type int, name string, age int, breed1 int, breed2 int, "
            "gender int, color1 int, color2 int, color3 int, maturity_size int, fur_length int, "
            "vaccinated int, dewormed int, sterilized int, health int, quantity int, fee double, "
            "state int, video_amt int, photo_amt double, description string, adoption_speed int",
    "pet_files": "path string, body string",
    "projects": "id string, teacher_id string, teacher_prefix string, school_state string, "
                "project_submitted_datetime string, project_grade_category string, "
                "project_subject_categories string, project_subject_subcategories string, "
                "project_title string, project_essay_1 string, project_essay_2 string, "
                "project_essay_3 string, project_essay_4 string, project_resource_summary string, "
                "teacher_number_of_previously_posted_projects int, project_is_approved int",
    "project_resources": "id string, description string, quantity bigint, price double",
    "variants": "seq_id bigint, protein_sequence string, ph double, data_source string, tm double",
    "nuclei_masks": "image_id string, height int, width int, encoded_pixels string",
}


def schema_of(name: str) -> StructType:
    """The declared ``StructType`` of a table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, with its declared schema when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(base_dir, name))
