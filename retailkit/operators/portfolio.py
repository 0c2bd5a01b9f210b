"""Skills and projects reports over the portfolio tables.

The reports run over every person at once: ``person_id`` is part of each
output, grouping and window, so a window is partitioned by person.  A person
with very many skills is a larger window partition, but the top-k windows are
planned as ``WindowGroupLimit`` (a per-partition limit before the shuffle),
so only k rows per person and map task cross the network.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailkit.session import checkpoint_dir

PROFILE_COLUMNS = ["id", "full_name", "headline", "location", "employment_type", "years_experience"]
SEARCH_TERMS = ("java", "sql")  # technology names searched for, case ignored
LEADERS = 50  # people with the broadest skills that others are compared with
SLICE = 500_000  # about the rows of known technologies that are sent to all tasks at a time


def _person(df: DataFrame, person_id) -> DataFrame:
    return df if person_id is None else df.where(F.col("person_id") == F.lit(person_id))


def person_profile(people: DataFrame) -> DataFrame:
    """Profile view of every person, values unchanged; the summary is left out."""
    return people.select(*PROFILE_COLUMNS)


def skill_score(level: Column, years: Column) -> Column:
    return level * 2 + years


def top_skills(skills: DataFrame, person_id=None, k: int = 5) -> DataFrame:
    """Each person's ``k`` best skills by score, then latest use (NULL first), then id."""
    s = _person(skills, person_id).withColumn("score", skill_score(F.col("level"), F.col("years")))
    w = Window.partitionBy("person_id").orderBy(
        F.col("score").desc(), F.col("last_used").desc_nulls_first(), F.col("id").asc()
    )
    ranked = s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return ranked.select("person_id", "id", "name", "level", "years", F.col("score").cast("int").alias("score"))


def ranked_skills(skills: DataFrame, person_id=None, k: int = 5) -> DataFrame:
    """Competition rank by years then level (descending); ranks up to ``k``, ties kept."""
    w = Window.partitionBy("person_id").orderBy(F.col("years").desc(), F.col("level").desc())
    ranked = _person(skills, person_id).withColumn("r", F.rank().over(w)).where(F.col("r") <= k)
    return ranked.select("person_id", "id", "name", "years", "level", F.col("r").cast("int").alias("r"))


def project_durations(projects: DataFrame, as_of, person_id=None) -> DataFrame:
    """Whole days from start to end, or to ``as_of`` for open projects; longest first."""
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    end = F.coalesce(F.col("end_date"), F.lit(as_of))
    out = _person(projects, person_id).select(
        "person_id", "id", "title", "role", "domain", F.datediff(end, F.col("start_date")).cast("int").alias("duration_days")
    )
    return out.orderBy(F.col("duration_days").desc(), "id")


def projects_by_domain(projects: DataFrame, person_id=None) -> DataFrame:
    """Projects and open projects per person and domain (exact text; NULL is a group)."""
    out = _person(projects, person_id).groupBy("person_id", "domain").agg(
        F.count(F.lit(1)).alias("projetos"), F.count_if(F.col("end_date").isNull()).alias("em_andamento")
    )
    return out.orderBy(F.col("projetos").desc(), "person_id", F.col("domain").asc_nulls_last())


def search_projects(projects: DataFrame, terms=SEARCH_TERMS, person_id=None) -> DataFrame:
    """Projects whose technology list contains any term, ignoring case, by title."""
    cond = None
    for t in terms:
        c = F.col("tech_stack").ilike(f"%{t}%")
        cond = c if cond is None else (cond | c)
    out = _person(projects, person_id).where(F.coalesce(cond, F.lit(False))).select("person_id", "id", "title")
    return out.orderBy("title", "id")


def _technology(name: Column) -> Column:
    return F.lower(F.btrim(name, F.lit(" \t\r\n")))


def _technologies(stack: Column) -> Column:
    """Distinct technologies of a comma-separated list."""
    return F.array_distinct(F.transform(F.split(stack, ","), _technology))


def technology_coverage(skills: DataFrame, projects: DataFrame) -> DataFrame:
    """``technology, people, projects, open_projects``: who knows a technology and what uses it.

    Names are compared in lower case without outer white space; empty ones are
    ignored.  People and projects count once per technology.  Both tables are
    reduced to the same columns, so that one grouping counts them together.
    """
    known = skills.select(_technology(F.col("name")).alias("technology"), "person_id").distinct()
    known = known.select("technology", F.col("person_id").isNotNull().cast("int").alias("people"), F.lit(0).alias("projects"), F.lit(0).alias("open_projects"))
    used = projects.select(F.explode(_technologies(F.col("tech_stack"))).alias("technology"), F.lit(0).alias("people"), F.lit(1).alias("projects"), F.col("end_date").isNull().cast("int").alias("open_projects"))
    return known.union(used).where("technology != ''").groupBy("technology").agg(*(F.sum(c).alias(c) for c in ("people", "projects", "open_projects")))


def _contenders(known: DataFrame, places: int) -> DataFrame:
    """The rows of ``known`` whose person can come among the first ``places`` for some set of technologies.

    A person is left out if as many others come before it whatever the set: they know
    all that it knows, each at least as well.  They are sought among the people with the
    broadest skills only, so that the work grows with the rows of ``known``.
    """
    breadth = known.groupBy("person_id").agg(F.count("*").alias("breadth"), F.sum("best").alias("total"))
    leaders = breadth.orderBy(F.desc("breadth"), F.desc("total"), "person_id").limit(LEADERS).select("person_id")
    leaders = known.join(F.broadcast(leaders), "person_id").select("technology", F.col("person_id").alias("leader"), F.col("best").alias("leader_best"))
    ahead = (F.col("leader_best") > F.col("best")) | ((F.col("leader_best") == F.col("best")) & (F.col("leader") < F.col("person_id")))
    beaten = known.join(F.broadcast(leaders), "technology").where(ahead).groupBy("person_id", "leader").agg(F.count("*").alias("breadth"))
    beaten = beaten.join(breadth, ["person_id", "breadth"], "left_semi").groupBy("person_id").agg(F.count("*").alias("by")).where(F.col("by") >= places)
    return known.join(beaten, "person_id", "left_anti")


def _best_people(sets: DataFrame, known: DataFrame, places: int) -> DataFrame:
    """``needed, person_id, known, score, rank``: the first people for each distinct list ``needed`` of technologies."""
    checkpoint_dir(sets.sparkSession)
    partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A few bytes of each list lead to many matches, so the lists are spread whatever their size.
    sets = sets.withColumn("set", F.monotonically_increasing_id()).checkpoint()
    wanted = sets.repartition(partitions, "set").select("set", F.explode("needed").alias("technology"))
    known = known.join(wanted.select("technology").distinct(), "technology", "left_semi").checkpoint()
    known = _contenders(known, places).checkpoint()

    def first(matches: DataFrame) -> DataFrame:
        order = Window.partitionBy("set").orderBy(F.desc("known"), F.desc("score"), "person_id")
        return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= places)

    slices = 1 + known.count() // SLICE
    own_slice = F.pmod(F.xxhash64("person_id"), F.lit(slices))
    found = []
    for i in range(slices):
        matches = wanted.join(F.broadcast(known.where(own_slice == i)), "technology").groupBy("set", "person_id")
        found.append(first(matches.agg(F.count("*").cast("int").alias("known"), F.sum("best").alias("score"))))
    best = found[0] if slices == 1 else first(reduce(DataFrame.union, found))
    return best.join(sets, "set").drop("set")


def project_staffing(projects: DataFrame, skills: DataFrame, people: DataFrame, places: int = 5) -> DataFrame:
    """``project_id, place, person_id, required, known, score``: who knows most of an open project's technologies.

    People are ranked by the technologies they know, then by their summed skill
    scores, then by id; the project's own person is left out.  Many projects need
    the same technologies, so people are ranked once for each distinct set of them,
    with one place more than asked for, as only one of them can own the project.
    """
    needed = F.sort_array(F.array_remove(_technologies(F.col("tech_stack")), ""))
    open_projects = projects.where("end_date IS NULL").select(F.col("id").alias("project_id"), F.col("person_id").alias("owner"), needed.alias("needed")).distinct()
    known = skills.join(people.select(F.col("id").alias("person_id")), "person_id", "left_semi")
    best = F.coalesce(F.max(skill_score(F.col("level"), F.col("years"))), F.lit(0))
    known = known.groupBy("person_id", _technology(F.col("name")).alias("technology")).agg(best.alias("best"))

    best = _best_people(open_projects.select("needed").distinct(), known, places + 1)
    candidates = open_projects.join(best, "needed").where(~F.col("owner").eqNullSafe(F.col("person_id")))
    place = F.row_number().over(Window.partitionBy("project_id").orderBy("rank"))
    return candidates.withColumn("place", place).where(F.col("place") <= places).select(
        "project_id", "place", "person_id", F.size("needed").alias("required"), "known", "score"
    )
