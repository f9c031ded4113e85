"""The shop's domain constants, exactly as they appear in its data."""

from typing import NamedTuple

# Post and item types.
ORDER = "shop_order"
REFUND = "shop_order_refund"
PRODUCT = "product"
LINE_ITEM = "line_item"

# Order statuses.
COMPLETED = "wc-completed"
REFUNDED = "wc-refunded"
OPEN_STATUSES = ("wc-processing", "wc-on-hold")
DEFAULT_STATUSES = (COMPLETED, *OPEN_STATUSES)

# Products with special handling.
EXPORTED_PRODUCTS = (1020, 4403, 5962)
QUANTITY_LOCKED_PRODUCTS = (1020, 4403)
SEX_TEST_PRODUCT = 5593
SEX_TEST = "Colubrid Sex"

# Item meta keys for the three payload formats, newest first, and for their backups.
PANEL_KEY = "snakes_panel"
CALCULATOR_KEY = "ccb_calculator"
FORM_KEY = "_gravity_forms_history"
PANEL_BACKUP_KEY = "_snakes_panel_backup"
CALCULATOR_BACKUP_KEY = "_ccb_calculator_backup"

# Item meta key that links a refund line to the refunded item.
REFUNDED_ITEM_KEY = "_refunded_item_id"

# Product meta keys for the test settings.
TESTS_KEY = "_snake_tests"
RECESSIVES_KEY = "_snake_recessive_tests"
PRICING_KEY = "_snake_pricing"
THRESHOLD_KEY = "_snake_full_panel_threshold"

# Calculator and form field labels.
HEADING_LABEL = "SNAKES/TESTS"
IDENTIFIER_LABEL = "Snake Identifier(User Defined)"
SECOND_IDENTIFIER_LABEL = "Reptile Identifier(User Defined)"
GENETICS_LABEL = "Known Genetics"
MAIN_TEST_LABEL = "Select Test"
SECONDARY_TESTS_LABEL = "Add Secondary Test For Same Shed"
THREE_TESTS_LABEL = "Pick 3 Tests"
COMMENT_LABEL = "Comment"
TOTAL_LABEL = "Total"
FORM_SECONDARY_LABEL = "Add Secondary Test"
FORM_MORE_LABEL = "Add More Snakes/Tests."

# Field roles used by the documents, independent of shop-specific labels; see ``Conventions.roles``.
TEST_ROLES = ("main", "secondary", "three")
UNEXPORTED_ROLES = ("comment", "total", "heading")

# Result values that the lab can report.
HETEROZYGOUS = "Heterozygous"
HOMOZYGOUS = "Homozygous"
NEGATIVE = "Negative"
RERUN = "Rerun in progress"
GENOTYPES = (HETEROZYGOUS, HOMOZYGOUS, NEGATIVE)
SEXES = ("Female", "Male")
SAMPLE_NEEDED = ("Need new shed", "Shed Not Received")
CONCLUSIVE_RESULTS = (*GENOTYPES, *SEXES)
INCONCLUSIVE_RESULTS = (*SAMPLE_NEEDED, RERUN)

# Label sheet and order form limits.
LABELS_PER_PAGE = 5
MANUAL_PICK_LIMIT = 10


class Conventions(NamedTuple):
    """Per-shop configuration: field labels, special products and the order statuses that count as sold."""

    identifier_labels: tuple[str, ...] = (IDENTIFIER_LABEL,)
    sex_test_product: int = SEX_TEST_PRODUCT
    exported_products: tuple[int, ...] = EXPORTED_PRODUCTS
    default_statuses: tuple[str, ...] = DEFAULT_STATUSES
    genetics_label: str = GENETICS_LABEL
    main_test_label: str = MAIN_TEST_LABEL
    secondary_tests_label: str = SECONDARY_TESTS_LABEL
    three_tests_label: str = THREE_TESTS_LABEL
    comment_label: str = COMMENT_LABEL
    total_label: str = TOTAL_LABEL
    heading_label: str = HEADING_LABEL
    form_secondary_label: str = FORM_SECONDARY_LABEL
    form_more_label: str = FORM_MORE_LABEL

    def roles(self) -> dict[str, str]:
        """Map calculator labels to their roles. Unmapped labels belong to descriptive fields."""
        return {
            self.heading_label: "heading",
            self.total_label: "total",
            self.comment_label: "comment",
            self.genetics_label: "genetics",
            **dict(zip(self.test_labels(), TEST_ROLES)),
            **dict.fromkeys(self.identifier_labels, "identifier"),
        }

    def test_labels(self) -> tuple[str, ...]:
        """Return the labels of the main test field and the two test list fields."""
        return self.main_test_label, self.secondary_tests_label, self.three_tests_label
