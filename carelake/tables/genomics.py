"""Genomic sequencing orders and results.

Each spec lists, one column per line and in declared order, the source header as the
feed sends it, the warehouse column name and its declared type. These names are the
warehouse's published column names, misspellings included, so they are stated literally.
"""
from carelake.spec import table

NGS_DEMOGRAPHIC_INFO = table(
    "ngs_demographic_info",
    partition_by="client_id",
    columns="""
    Demographic_id         demographic_id         int
    HealthRecordKey        health_record_key      int
    Patient_first_name     patient_first_name     string
    Patient_last_name      patient_last_name      string
    Patient_date_of_birth  patient_date_of_birth  date
    Patient_gender         patient_gender         string
    Patient_mrn            patient_mrn            string
    ClientID               client_id              int
    ClientName             client_name            string
    HealthTokenID          health_token_id        binary
""",
)

NGS_ORDER_DETAILS_INFO = table(
    "ngs_order_details_info",
    partition_by="client_id",
    columns="""
    order_info_id                 order_info_id                 int
    HealthRecordKey               health_record_key             int
    order_id                      order_id                      string
    order_type                    order_type                    string
    report_date                   report_date                   date
    signed_by                     signed_by                     string
    order_report_version          order_report_version          int
    specimen_accessioned_id       specimen_accessioned_id       string
    specimen_collection_date      specimen_collection_date      date
    specimen_received_date        specimen_received_date        date
    specimen_sample_type          specimen_sample_type          string
    physician_first_name          physician_first_name          string
    physician_last_name           physician_last_name           string
    physician_npi                 physician_npi                 int
    physician_ordering_facility   physician_ordering_facility   string
    report_disease_name           report_disease_name           string
    primary_icd_code              primary_icd_code              string
    primary_icd_description       primary_icd_description       string
    secondary_icd_code            secondary_icd_code            string
    secondary_icd_description     secondary_icd_description     string
    tumor_stage                   tumor_stage                   string
    histology_full_description    histology_full_description    string
    tissue_site_full_description  tissue_site_full_description  string
    cancer_type                   cancer_type                   string
    isCancelled                   is_cancelled                  string
    ClientID                      client_id                     int
    ClientName                    client_name                   string
    HealthTokenID                 health_token_id               binary
""",
)

NGS_TESTING_STATUS = table(
    "ngs_testing_status",
    partition_by="client_id",
    columns="""
    Status_id                 status_id                 int
    HealthRecordKey           health_record_key         int
    order_id                  order_id                  string
    order_type                order_type                string
    report_date               report_date               date
    specimen_collection_date  specimen_collection_date  date
    specimen_received_date    specimen_received_date    date
    test                      test                      string
    decision                  decision                  string
    failure_reasons           failure_reasons           string
    failure_reason            failure_reason            string
    signed_by                 signed_by                 string
    ClientID                  client_id                 int
    ClientName                client_name               string
    HealthTokenID             health_token_id           binary
""",
)

NGS_GENOMIC_RESULTS = table(
    "ngs_genomic_results",
    partition_by="client_id",
    columns="""
    Genomin_id                            genomin_id                            int
    HealthRecordKey                       health_record_key                     int
    order_id                              order_id                              string
    name                                  name                                  string
    go_name                               go_name                               string
    test                                  test                                  string
    marker                                marker                                string
    result_type                           result_type                           string
    gene_type                             gene_type                             string
    variant_type                          variant_type                          string
    snv_indel_details_gene                snv_indel_details_gene                string
    snv_indel_details_alteration          snv_indel_details_alteration          string
    snv_indel_details_location            snv_indel_details_location            string
    snv_indel_details_vaf                 snv_indel_details_vaf                 string
    snv_indel_details_clinvar             snv_indel_details_clinvar             string
    snv_indel_details_transcript_id       snv_indel_details_transcript_id       string
    snv_indel_details_type                snv_indel_details_type                string
    snv_indel_details_pathway             snv_indel_details_pathway             string
    snv_indel_details_in_del_type         snv_indel_details_in_del_type         string
    snv_indel_details_chromosome          snv_indel_details_chromosome          string
    snv_indel_details_exon                snv_indel_details_exon                string
    snv_indel_details_codon               snv_indel_details_codon               string
    snv_indel_details_c_dot               snv_indel_details_c_dot               string
    snv_indel_details_p_dot               snv_indel_details_p_dot               string
    snv_indel_details_description         snv_indel_details_description         string
    cnv_details_alteration                cnv_details_alteration                string
    cnv_details_location                  cnv_details_location                  string
    cnv_details_fold_change               cnv_details_fold_change               string
    cnv_details_transcript_id             cnv_details_transcript_id             string
    cnv_details_pathway                   cnv_details_pathway                   string
    cnv_details_gene                      cnv_details_gene                      string
    cnv_details_description               cnv_details_description               string
    fusion_details_alteration             fusion_details_alteration             string
    fusion_details_breakpoint             fusion_details_breakpoint             string
    fusion_details_pathway                fusion_details_pathway                string
    fusion_details_gene_description       fusion_details_gene_description       string
    fusion_details_description            fusion_details_description            string
    marker_profiles_name                  marker_profiles_name                  string
    marker_profiles_components            marker_profiles_components            string
    marker_profiles_report_sections       marker_profiles_report_sections       string
    in_del_type                           in_del_type                           string
    vaf                                   vaf                                   string
    chromosome                            chromosome                            string
    exon                                  exon                                  int
    codon                                 codon                                 int
    c_dot                                 c_dot                                 string
    p_dot                                 p_dot                                 string
    sift_class                            sift_class                            string
    polyphen_class                        polyphen_class                        string
    protein_family_description            protein_family_description            string
    cnv_details_cnv_call                  cnv_details_cnv_call                  string
    fusion_details_donor_gene             fusion_details_donor_gene             string
    fusion_details_donor_exon             fusion_details_donor_exon             string
    fusion_details_acceptor_gene          fusion_details_acceptor_gene          string
    fusion_details_acceptor_exon          fusion_details_acceptor_exon          string
    clinical_trials_trial_id              clinical_trials_trial_id              string
    clinical_trials_name                  clinical_trials_name                  string
    clinical_trials_phase                 clinical_trials_phase                 int
    clinical_trials_location              clinical_trials_location              string
    clinical_trials_distance_description  clinical_trials_distance_description  string
    ClientID                              client_id                             int
    ClientName                            client_name                           string
    HealthTokenID                         health_token_id                       binary
""",
)

NGS_IMMUNE_RESULTS = table(
    "ngs_immune_results",
    partition_by="client_id",
    columns="""
    Immune_id                                        immune_id                                        int
    Order_id                                         order_id                                         string
    HealthRecordKey                                  health_record_key                                int
    name                                             name                                             string
    go_name                                          go_name                                          string
    test                                             test                                             string
    marker                                           marker                                           string
    gene_description                                 gene_description                                 string
    result_numeric                                   result_numeric                                   string
    result_string                                    result_string                                    string
    units                                            units                                            string
    interpretation                                   interpretation                                   string
    immune_cycle_role                                immune_cycle_role                                string
    marker_profiles_name                             marker_profiles_name                             string
    marker_profiles_components                       marker_profiles_components                       string
    immune_phenotype                                 immune_phenotype                                 string
    therapy_considerations_level_of_evidence         therapy_considerations_level_of_evidence         string
    therapy_considerations_parenthetical_statements  therapy_considerations_parenthetical_statements  string
    references_title                                 references_title                                 string
    clinical_trials_distance_description             clinical_trials_distance_description             string
    references_index                                 references_index                                 string
    ClientID                                         client_id                                        int
    ClientName                                       client_name                                      string
    HealthTokenID                                    health_token_id                                  binary
""",
)

NGS_THERAPY_CLINICAL_TRIALS = table(
    "ngs_therapy_clinical_trials",
    partition_by="client_id",
    columns="""
    therapy_id                               therapy_id                               int
    healthrecordkey                          health_record_key                        int
    order_id                                 order_id                                 string
    therapy_details_therapy                  therapy_details_therapy                  string
    therapy_details_therapy_description      therapy_details_therapy_description      string
    indication_fda_approved                  indication_fda_approved                  string
    indication_nccn_recommended              indication_nccn_recommended              string
    indication_fda_uncertain_benefit         indication_fda_uncertain_benefit         string
    indication_nccn_uncertain_benefit        indication_nccn_uncertain_benefit        string
    indication_expanded_access               indication_expanded_access               string
    indication_benefit_statement             indication_benefit_statement             string
    indication_uncertain_benefit_statement   indication_uncertain_benefit_statement   string
    clinical_significance_amp_cap_asco_tier  clinical_significance_amp_cap_asco_tier  string
    clinical_significance_evidence           clinical_significance_evidence           string
    clinical_trials_trial_id                 clinical_trials_trial_id                 string
    clinical_trials_name                     clinical_trials_name                     string
    clinical_trials_phase                    clinical_trials_phase                    string
    clinical_trials_location                 clinical_trials_location                 string
    therapy_details_report_section           therapy_details_report_section           string
    marker_profiles_report_sections          marker_profiles_report_sections          string
    therapy_considerations_therapy           therapy_considerations_therapy           string
    therapy_considerations_indications       therapy_considerations_indications       string
    therapy_considerations_sources           therapy_considerations_sources           string
    therapy_considerations_other_tumor_type  therapy_considerations_other_tumor_type  string
    therapy_considerations_report_section    therapy_considerations_report_section    string
    marker                                   marker                                   string
    ClientID                                 client_id                                int
    ClientName                               client_name                              string
    HealthTokenID                            health_token_id                          binary
""",
)

TABLES = (NGS_DEMOGRAPHIC_INFO, NGS_ORDER_DETAILS_INFO, NGS_TESTING_STATUS, NGS_GENOMIC_RESULTS, NGS_IMMUNE_RESULTS, NGS_THERAPY_CLINICAL_TRIALS,)
