"""Small hand-built inputs. All names, ids and values are made up for the tests."""

from taxastat.sources.tables import FrameInputs

TAXREF = (
    "ord long, CD_NOM long, CD_REF long, RANG string, FR string, REGNE string, CLASSE string, ORDRE string, "
    "FAMILLE string, HABITAT int, GROUP1_INPN string, GROUP2_INPN string, GROUP3_INPN string, LB_NOM string, "
    "NOM_COMPLET string, NOM_VERN string"
)
BDC = (
    "ord long, CD_NOM long, CD_REF long, LB_NOM string, LB_TYPE_STATUT string, LB_ADM_TR string, "
    "NIVEAU_ADMIN string, CODE_STATUT string, LABEL_STATUT string, RQ_STATUT string, FULL_CITATION string, "
    "DOC_URL string, REGNE string, CLASSE string"
)
DEP = "ord long, dep string, anc_reg string, reg string"
PATCH = "ord long, CD_REF long, LB_NOM string, RANG string, STATUT string, CRITERES string"
ZH = "ord long, CD_REF long, LB_NOM string"
PACA = ("ord long, CD_NOM string, LRR_N string, LRR_N_det string, LRR_H string, LRR_H_det string, "
        "LRR_P string, LRR_P_det string")
AURA = ("ord long, CD_NOM long, LRR_N string, LRR_N_det string, LRR_H string, LRR_H_det string, "
        "LRR_P string, LRR_P_det string")


def taxon(cd_nom, cd_ref=None, rang="ES", fr="P", regne="Animalia", classe="Insecta", ordre="Diptera",
          habitat=3, g1="", g2="", g3="", lb_nom=None, nom_vern=None):
    return (cd_nom, cd_ref if cd_ref is not None else cd_nom, rang, fr, regne, classe, ordre, "Fam", habitat,
            g1, g2, g3, lb_nom or f"Taxon {cd_nom}", f"{lb_nom or 'Taxon'} Auteur, 1900", nom_vern)


def status(cd_ref, type_, territory, code, remark=None, classe="Insecta", regne="Animalia", label=None):
    return (cd_ref, cd_ref, None, type_, territory, None, code, label or f"Texte {code}", remark, None, None,
            regne, classe)


def numbered(rows):
    return [(i,) + tuple(r) for i, r in enumerate(rows)]


def make_inputs(spark, taxref=(), bdc=(), dep=(), lrnn=(), lrnh=(), lrnp=(), zh=(), paca=(), aura=()):
    frames = {
        "taxref": spark.createDataFrame(numbered(taxref), TAXREF),
        "bdc": spark.createDataFrame(numbered(bdc), BDC),
        "dep": spark.createDataFrame(numbered(dep), DEP),
        "lrnn": spark.createDataFrame(numbered(lrnn), PATCH),
        "lrnh": spark.createDataFrame(numbered(lrnh), PATCH),
        "lrnp": spark.createDataFrame(numbered(lrnp), PATCH),
        "zh": spark.createDataFrame(numbered(zh), ZH),
        "lrr_paca": spark.createDataFrame(numbered(paca), PACA),
        "lrr_aura": spark.createDataFrame(numbered(aura), AURA),
    }
    return FrameInputs(spark, frames)
