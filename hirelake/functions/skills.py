"""The built-in skill dictionary."""

from pyspark.sql import Column

from hirelake.functions.lexicon import Lexicon, substring_term, word_followed_by
from hirelake.functions.text import map_lookup

# Category -> canonical skill name -> search terms. Plain strings match whole words only.
# A posting's skills are listed in this order.
SKILLS_BY_CATEGORY = {
    "Programming Languages": {
        "Python": ["python"],
        "SQL": ["sql"],
        "Java": [substring_term("java", context="java(?!script)")],
        "Scala": ["scala"],
        "Java/Scala": ["jvm"],
        "Bash/Shell": ["bash", substring_term("shell script")],
        "Go": [
            "golang",
            word_followed_by("go", "developer", "engineer", "language", "programming"),
        ],
    },
    "Big Data / Processing Frameworks": {
        "Apache Spark": ["spark", "pyspark"],
        "Hadoop": ["hadoop", "hdfs"],
        "Hive": ["hive"],
        "Kafka": ["kafka"],
        "Flink": ["flink"],
        "Storm": ["apache storm"],
        "Beam": ["apache beam", "dataflow"],
        "Presto/Trino": ["presto", "trino"],
        "MapReduce": ["mapreduce"],
    },
    "Cloud Platforms": {
        "AWS": ["aws", "amazon web services"],
        "Azure": ["azure"],
        "GCP": ["gcp", "google cloud"],
        "Databricks": ["databricks"],
        "Snowflake": ["snowflake"],
    },
    "AWS Services": {
        "S3": ["s3"],
        "Redshift": ["redshift"],
        "EMR": ["emr"],
        "Glue": ["aws glue", "glue etl"],
        "Lambda": ["aws lambda"],
        "Kinesis": ["kinesis"],
        "Athena": ["athena"],
    },
    "Azure Services": {
        "Azure Data Factory": ["azure data factory", "adf"],
        "Azure Synapse": ["synapse"],
        "Azure Data Lake": ["azure data lake", "adls"],
    },
    "GCP Services": {
        "BigQuery": ["bigquery"],
        "Google Cloud Storage": ["google cloud storage", "gcs"],
        "Dataproc": ["dataproc"],
        "Pub/Sub": ["pub/sub", "pubsub"],
    },
    "Databases / Data Warehouses": {
        "PostgreSQL": [substring_term("postgres")],
        "MySQL": ["mysql"],
        "SQL Server": ["sql server", "mssql"],
        "Oracle": ["oracle db", "oracle database"],
        "MongoDB": ["mongodb", "mongo db"],
        "Cassandra": ["cassandra"],
        "DynamoDB": ["dynamodb"],
        "Redis": ["redis"],
        "Elasticsearch": ["elasticsearch", "elastic search"],
        "Teradata": ["teradata"],
    },
    "Data Lake / Table Formats": {
        "Delta Lake": ["delta lake", "delta table"],
        "Apache Iceberg": ["iceberg"],
        "Apache Hudi": ["hudi"],
        "Parquet": ["parquet"],
        "Avro": ["avro"],
        "ORC": ["orc"],
    },
    "Orchestration / Workflow": {
        "Airflow": ["airflow"],
        "dbt": ["dbt"],
        "Prefect": ["prefect"],
        "Dagster": ["dagster"],
        "Luigi": ["luigi"],
        "Azure Data Factory (orchestration)": ["adf pipeline"],
        "Databricks Workflows": ["databricks workflows"],
    },
    "DevOps / CI-CD / Infra": {
        "Docker": [
            "docker",
            substring_term("containerized"),
            substring_term("containerization"),
        ],
        "Kubernetes": ["kubernetes", "k8s"],
        "Terraform": ["terraform"],
        "Jenkins": ["jenkins"],
        "GitHub Actions": ["github actions"],
        "GitLab CI": ["gitlab ci"],
        "CI/CD": ["ci/cd", "continuous integration", "continuous deployment"],
        "Ansible": ["ansible"],
    },
    "Version Control": {
        "Git": ["git"],
        "GitHub": ["github"],
        "GitLab": ["gitlab"],
        "Bitbucket": ["bitbucket"],
    },
    "Data Modeling / Concepts": {
        "ETL/ELT": ["etl", "elt"],
        "Data Warehousing": [
            substring_term("data warehouse"),
            substring_term("data warehousing"),
        ],
        "Data Modeling": [
            substring_term("data modeling"),
            substring_term("data modelling"),
            substring_term("dimensional modeling"),
            substring_term("dimensional modelling"),
        ],
        "Star Schema": ["star schema"],
        "Data Lake": ["data lake"],
        "Data Governance": ["data governance"],
        "Data Quality": ["data quality"],
        "Master Data Management": ["master data management", "mdm"],
        "Medallion Architecture": [
            "medallion architecture",
            substring_term("bronze", context="bronze.{0,10}silver.{0,10}gold"),
        ],
    },
    "Streaming / Real-Time": {
        "Stream Processing": [
            "stream processing",
            "streaming data",
            "real-time processing",
        ],
        "Change Data Capture": ["change data capture", "cdc"],
    },
    "BI / Visualization": {
        "Tableau": ["tableau"],
        "Power BI": ["power bi", "powerbi"],
        "Looker": ["looker"],
        "Databricks SQL": ["databricks sql"],
    },
    "Other Tools / Libraries": {
        "Pandas": ["pandas"],
        "NumPy": ["numpy"],
        "Jupyter": ["jupyter"],
        "REST APIs": ["rest api", "restful api"],
        "Excel": ["excel"],
        "JIRA": ["jira"],
        "Agile/Scrum": ["agile", "scrum"],
    },
}

SKILLS = Lexicon(
    entry for skills in SKILLS_BY_CATEGORY.values() for entry in skills.items()
)
CATEGORY_BY_SKILL = {
    skill: category
    for category, skills in SKILLS_BY_CATEGORY.items()
    for skill in skills
}


def skill_category(skill: Column | str) -> Column:
    """Return the category of a built-in skill, or null for a custom skill."""
    return map_lookup(skill, CATEGORY_BY_SKILL, "string")
