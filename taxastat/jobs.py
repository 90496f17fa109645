"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<root>/<name>.parquet``) and returns its result as a DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from taxastat.operators import national, rank_protection, regional, releases, succession, taxonomy, territories
from taxastat.plans import legal_texts as legal
from taxastat.plans import regional_statuses as region_table
from taxastat.plans import species_list as species
from taxastat.session import cut_lineage, output_root
from taxastat.sources.tables import Inputs


def _folder_of(spark: SparkSession, kind: str, root: str) -> str:
    """The output folder that belongs to an input folder: the same in every run."""
    return output_root(spark, f"{kind}-{hashlib.sha256(root.encode()).hexdigest()[:16]}")


def _published(spark: SparkSession, root: str, layer: str, table: DataFrame, columns: list[str]) -> DataFrame:
    """Write a table as its layer and text copy and return it as stored."""
    from taxastat.plans.editions import publish_layer

    out = _folder_of(spark, "published", root)
    return spark.read.parquet(publish_layer(spark, out, layer, table, columns)[0])


def species_list_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the species list as a layer and a text copy; return the layer."""
    return _published(spark, root, "species_list", species.species_list(Inputs(spark, root)),
                      species.SPECIES_LIST_COLUMNS)


def species_list_kingdom_job(spark: SparkSession, root: str, kingdom: str = "Plantae") -> DataFrame:
    return species.species_list(Inputs(spark, root), kingdom=kingdom)


def regional_statuses_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the regional table as a layer and a text copy; return its rows."""
    from taxastat.plans.editions import publish_layer

    table = region_table.regional_statuses_order(region_table.build_regional_statuses(Inputs(spark, root)))
    out = _folder_of(spark, "published", root)
    return publish_layer(spark, out, "regional_statuses", table, region_table.written_columns())[1]


def regional_statuses_kingdom_job(spark: SparkSession, root: str, kingdom: str = "Plantae") -> DataFrame:
    table = region_table.regional_statuses_order(region_table.build_regional_statuses(Inputs(spark, root), kingdom))
    return region_table.one_at_a_time(cut_lineage(table)).select(*region_table.written_columns())


def legal_texts_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the legal texts as a layer and a text copy; return the layer."""
    i = Inputs(spark, root)
    return _published(spark, root, "legal_texts", legal.legal_texts(i.register, i.territories),
                      legal.LEGAL_TEXT_COLUMNS)


def register_release_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Statuses that the register's current release adds or withdraws."""
    i = Inputs(spark, root)
    return releases.register_changes(i.register, i.previous_register, i.name_ids())


def red_list_changes_between_releases_job(spark: SparkSession, root: str) -> DataFrame:
    """Taxa whose national red-list categories differ between the two releases."""
    i = Inputs(spark, root)
    return releases.red_list_changes(i.register, i.previous_register, i.name_ids())


def taxon_succession_job(spark: SparkSession, root: str) -> DataFrame:
    """What became of each taxon of the previous taxonomy release."""
    i = Inputs(spark, root)
    return succession.taxon_succession(i.previous_taxonomy.select("CD_NOM", "CD_REF"), i.name_ids())


def protection_across_ranks_job(spark: SparkSession, root: str) -> DataFrame:
    """National protections of each taxon and of the taxa above and below it."""
    i = Inputs(spark, root)
    return rank_protection.protection_across_ranks(i.taxonomy, i.register)


def edition_updates_job(spark: SparkSession, root: str) -> DataFrame:
    """The keys whose published rows differ from the previous release; writes the rows to send."""
    from taxastat.plans.edition_updates import edition_updates

    return edition_updates(Inputs(spark, root), _folder_of(spark, "updates", root))


def regional_taxa_not_listed_job(spark: SparkSession, root: str) -> DataFrame:
    """Taxa with regional statuses that the species list lacks, with the reason."""
    i = Inputs(spark, root)
    return releases.taxa_not_listed(region_table.regional_presence(i), i.taxonomy)


def national_protection_job(spark: SparkSession, root: str) -> DataFrame:
    return national.national_protection(Inputs(spark, root).register)


def national_red_list_job(spark: SparkSession, root: str) -> DataFrame:
    return national.national_red_list(Inputs(spark, root).register)


def habitats_directive_job(spark: SparkSession, root: str) -> DataFrame:
    return national.habitats_directive(Inputs(spark, root).register)


def birds_directive_job(spark: SparkSession, root: str) -> DataFrame:
    return national.birds_directive(Inputs(spark, root).register)


def breeding_red_list_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return national.patch_red_list(i.breeding, i.name_ids(), "LRN_N")


def wintering_red_list_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return national.patch_red_list(i.wintering, i.name_ids(), "LRN_H")


def passage_red_list_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return national.patch_red_list(i.passage, i.name_ids(), "LRN_P")


def wetland_indicator_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return national.wetland_indicator(i.wetland, i.name_ids())


def metropolitan_taxa_job(spark: SparkSession, root: str) -> DataFrame:
    t = taxonomy.metropolitan_taxa(Inputs(spark, root).taxonomy)
    return t.select("CD_REF", "RANG", "FR", "REGNE", "LB_NOM")


def taxon_groups_job(spark: SparkSession, root: str) -> DataFrame:
    return taxonomy.taxon_groups(Inputs(spark, root).taxonomy)


def search_labels_job(spark: SparkSession, root: str) -> DataFrame:
    return taxonomy.search_labels(Inputs(spark, root).taxonomy)


def territory_hierarchy_job(spark: SparkSession, root: str) -> DataFrame:
    return territories.territory_hierarchy(Inputs(spark, root).territories)


def region_territory_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    return territories.region_territory_bridge(Inputs(spark, root).territories)


def regional_source_routing_job(spark: SparkSession, root: str) -> DataFrame:
    return territories.regional_source_routing(Inputs(spark, root).territories)


def regional_protection_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return regional.regional_protection(i.register, i.territories)


def regional_red_list_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return regional.regional_red_list(i.register, i.territories)


def regional_seasonal_red_list_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return regional.regional_seasonal_red_list(i.register, i.territories, i.paca_birds, i.aura_birds, i.name_ids())


def seasonal_fallback_birds_only_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return regional.regional_seasonal_red_list(
        i.register, i.territories, i.paca_birds, i.aura_birds, i.name_ids(), birds_only=True
    )


def departmental_protection_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return regional.departmental_protection(i.register, i.territories)


def departmental_protection_corrected_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return regional.departmental_protection(i.register, i.territories, repeat_entries=False)


def determinant_species_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return regional.determinant_species(i.register, i.territories)


# Published tables derived further.

def _text_file(spark: SparkSession, root: str, layer: str, records: DataFrame) -> DataFrame:
    """Write numbered records as one text file in a new version of ``layer``; return the records as stored."""
    from taxastat.plans.csv_export import write_lines
    from taxastat.sources.sinks import layer_path, new_version, publish, write_table

    out, table, file = _folder_of(spark, "text", root), new_version(f"{layer}_records"), new_version(layer)
    stored = spark.read.parquet(write_table(records, out, table))
    write_lines(stored, *records.columns, layer_path(out, file), single_file=True)
    publish(spark, out, {f"{layer}_records": table, layer: file})
    return stored


def legal_texts_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the legal texts as a semicolon-separated text file; return its lines."""
    from taxastat.plans.csv_export import render_delimited

    i = Inputs(spark, root)
    texts = legal.legal_texts(i.register, i.territories)
    return _text_file(spark, root, "legal_texts", render_delimited(texts, legal.LEGAL_TEXT_COLUMNS, "line_no", "line"))


def species_list_csv_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the species list as a semicolon-separated text file; return its records."""
    from taxastat.plans.csv_export import render_delimited

    table = species.species_list(Inputs(spark, root))
    return _text_file(spark, root, "species_list", render_delimited(table, species.SPECIES_LIST_COLUMNS, "record_no", "record"))


def edition_text_copies_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish all editions with their text copies; return the records of these files."""
    from taxastat.plans.editions import edition_records, write_editions

    out = _folder_of(spark, "editions", root)
    return edition_records(spark, out, tables=write_editions(Inputs(spark, root), out)[1])


def legal_text_usage_job(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return legal.legal_text_usage(i.register, i.territories)


def taxa_without_status_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    return reports.taxa_without_status(species.build_species_list(Inputs(spark, root)))


def status_counts_by_group_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    return reports.status_counts_by_group(species.build_species_list(Inputs(spark, root)))


def threatened_national_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    return reports.threatened_national(species.build_species_list(Inputs(spark, root)))


def unprotected_threatened_taxa_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    i = Inputs(spark, root)
    return reports.unprotected_threatened_taxa(
        species.build_species_list(i), region_table.regional_presence(i)
    )


def red_list_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    return reports.red_list_matrix(species.build_species_list(Inputs(spark, root)))


def region_summary_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    return reports.region_summary(region_table.regional_presence(Inputs(spark, root)))


def regional_vs_national_red_list_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    i = Inputs(spark, root)
    return reports.regional_vs_national_red_list(
        regional.regional_red_list(i.register, i.territories), national.national_red_list(i.register)
    )


def regional_red_list_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    i = Inputs(spark, root)
    return reports.regional_red_list_matrix(regional.regional_red_list(i.register, i.territories), i.taxonomy)


def determinant_by_region_group_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    i = Inputs(spark, root)
    return reports.determinant_by_region_group(regional.determinant_taxa(i.register, i.territories), i.taxonomy)


def department_protection_counts_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    i = Inputs(spark, root)
    return reports.department_protection_counts(i.register, i.territories)


def protected_taxa_by_department_group_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    i = Inputs(spark, root)
    return reports.protected_taxa_by_department_group(i.register, i.territories, taxonomy.published_taxa(i.taxonomy))


def regional_status_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    i = Inputs(spark, root)
    return reports.regional_status_coverage(
        region_table.regional_presence(i), taxonomy.published_taxa(i.taxonomy),
        territories.territory_hierarchy(i.territories),
    )


def category_dictionary_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.plans import reports

    i = Inputs(spark, root)
    return reports.category_dictionary({
        "Groupe": taxonomy.published_taxa(i.taxonomy),
        "REGION": region_table.regions_with_statuses(i),
    })


# Taxonomy checks and search.

def accepted_name_closure_job(spark: SparkSession, root: str) -> DataFrame:
    return taxonomy.accepted_name_closure(Inputs(spark, root).taxonomy)


def taxonomy_dangling_refs_job(spark: SparkSession, root: str) -> DataFrame:
    return taxonomy.dangling_refs(Inputs(spark, root).taxonomy)


def taxonomy_synonym_chains_job(spark: SparkSession, root: str) -> DataFrame:
    return taxonomy.synonym_chains(Inputs(spark, root).taxonomy)


def synonym_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return taxonomy.synonym_counts(Inputs(spark, root).taxonomy)


def homonym_names_job(spark: SparkSession, root: str) -> DataFrame:
    return taxonomy.homonym_names(Inputs(spark, root).taxonomy)


def name_search_job(spark: SparkSession, root: str, term: str = "grenouille") -> DataFrame:
    from taxastat.operators import search

    return search.name_search(Inputs(spark, root).raw("taxref"), term)


def common_name_index_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import search

    return search.common_name_index(Inputs(spark, root).taxonomy)


def patch_id_resolution_job(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import functions as F

    i = Inputs(spark, root)
    ids = None
    for df, col in ((i.breeding, "CD_REF"), (i.wintering, "CD_REF"), (i.passage, "CD_REF"),
                    (i.wetland, "CD_REF"), (i.aura_birds, "CD_NOM")):
        part = df.select(F.col(col).cast("bigint").alias("id"))
        ids = part if ids is None else ids.unionByName(part)
    ids = ids.where(F.col("id").isNotNull()).distinct()
    names = i.name_ids()
    strict = taxonomy.resolve_strict(ids, "id", names, out_col="strict_ref")
    return strict.select(
        "id", F.col("strict_ref").isNotNull().alias("known"),
        F.coalesce("strict_ref", "id").alias("lenient_ref"), "strict_ref",
    )


# Register checks and statistics.

def register_unknown_taxa_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import quality

    i = Inputs(spark, root)
    return quality.register_unknown_taxa(i.register, i.taxonomy)


def register_synonym_refs_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import quality

    i = Inputs(spark, root)
    return quality.register_synonym_refs(i.register, i.taxonomy)


def synonym_status_loss_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import quality

    i = Inputs(spark, root)
    return quality.synonym_status_loss(i.register, i.taxonomy)


def register_duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import quality
    from taxastat.sources.tables import REGISTER_COLUMNS

    return quality.duplicate_rows(Inputs(spark, root).raw("bdc"), REGISTER_COLUMNS)


def code_label_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import quality

    return quality.code_label_conflicts(Inputs(spark, root).register)


def unmatched_territories_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import quality

    i = Inputs(spark, root)
    return quality.unmatched_territories(i.register, i.territories)


def patch_repeated_ids_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import quality

    i = Inputs(spark, root)
    return quality.repeated_ids({
        "lrnn": (i.breeding, "CD_REF"), "lrnh": (i.wintering, "CD_REF"), "lrnp": (i.passage, "CD_REF"),
        "zh": (i.wetland, "CD_REF"), "lrr_aura": (i.aura_birds, "CD_NOM"),
    })


def padded_text_values_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import quality

    i = Inputs(spark, root)
    return quality.padded_values({name: i.raw(name).drop("ord") for name in ("taxref", "bdc", "dep")})


def territory_table_check_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import quality

    return quality.territory_table_check(Inputs(spark, root).territories)


def taxa_without_group_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import quality

    return quality.taxa_without_group(Inputs(spark, root).taxonomy)


def register_counts_by_territory_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import stats

    return stats.register_counts_by_territory(Inputs(spark, root).register)


def approx_taxa_per_territory_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import stats

    return stats.approx_taxa_per_territory(Inputs(spark, root).register)


def approx_statuses_per_taxon_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import stats

    return stats.approx_statuses_per_taxon_quantiles(Inputs(spark, root).register)


def heavy_taxa_approx_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import stats

    return stats.heavy_taxa(Inputs(spark, root).register)


def top_listed_taxa_job(spark: SparkSession, root: str) -> DataFrame:
    from taxastat.operators import stats

    i = Inputs(spark, root)
    return stats.top_listed_taxa(i.register, i.taxonomy)


# Ingest, publishing and streams (these write under the session's output folder).

def register_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the normalised register and its quarantine; return the register as written."""
    import uuid

    from taxastat.session import output_root
    from taxastat.sources import ingest

    paths = ingest.write_register_ingest(Inputs(spark, root), output_root(spark, f"ingest-{uuid.uuid4().hex}"))
    return spark.read.parquet(paths["register"])


def paca_patch_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the bird list with numeric ids and its quarantine; return the list as written."""
    import uuid

    from taxastat.session import output_root
    from taxastat.sources import ingest

    paths = ingest.write_paca_ingest(Inputs(spark, root), output_root(spark, f"ingest-{uuid.uuid4().hex}"))
    return spark.read.parquet(paths["paca_birds"])


def publish_editions_job(spark: SparkSession, root: str) -> DataFrame:
    import uuid

    from taxastat.plans.editions import publish_editions
    from taxastat.session import output_root

    return publish_editions(Inputs(spark, root), output_root(spark, f"editions-{uuid.uuid4().hex}"))


def consolidate_all_job(spark: SparkSession, root: str) -> DataFrame:
    import uuid

    from taxastat.plans.editions import consolidate_all
    from taxastat.session import output_root

    return consolidate_all(Inputs(spark, root), output_root(spark, f"consolidation-{uuid.uuid4().hex}"))


def streaming_national_protection_job(spark: SparkSession, root: str) -> DataFrame:
    """National protection kept from the register as a stream; a later run takes up new files only."""
    from taxastat.streaming import register_stream as rs

    return _streamed(spark, root, "national_protection_stream", rs.NATIONAL_PROTECTION, rs.national_protection_stream)


def streaming_determinant_species_job(spark: SparkSession, root: str) -> DataFrame:
    """Determinant species kept from the register as a stream; a later run takes up new files only."""
    from taxastat.streaming import register_stream as rs

    def start(spark, source, out, checkpoint):
        return rs.determinant_species_stream(spark, source, Inputs(spark, root).territories, out, checkpoint)

    return _streamed(spark, root, "determinant_species_stream", rs.DETERMINANT_SPECIES, start)


def _streamed(spark: SparkSession, root: str, name: str, table, start) -> DataFrame:
    """Take up the register's new files, all of them if one was replaced, and publish the table."""
    from taxastat.sources.sinks import replace_layer
    from taxastat.sources.tables import REGISTER, table_path
    from taxastat.streaming import register_stream as rs

    out, source = _folder_of(spark, name, root), table_path(root, "{" + REGISTER + "}")
    progress = rs.progress_folder(spark, source, out)
    start(spark, source, progress, f"{progress}/checkpoint").awaitTermination()
    rs.progress_folder(spark, source, out)
    return spark.read.parquet(replace_layer(rs.current_table(spark, progress, table), out, name))
