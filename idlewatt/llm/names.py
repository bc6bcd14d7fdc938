"""Small word lists for recognising personal names."""

from __future__ import annotations

# Common given names by script and gender, excluding those that are also everyday words.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Aisha Alice Amanda Ana Anna Barbara Camille Carmen Chloé Claire Claudia Elena Elizabeth
        Emily Emma Fatima Hannah Isabel Jane Janet Jennifer Jessica Julia Karen Katharina Laura
        Linda Lisa Lucía Margaret Maria Marie Mary Monika Nancy Natalia Nathalie Olivia Patricia
        Priya Sabine Sandra Sarah Sofia Sophie Susan Ursula Yuki
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Christopher Daniel David Diego
        François George Hans Hiroshi Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus
        Louis Luis Manuel Matthew Michael Michel Miguel Mohammed Nicolas Omar Paul Pedro Peter
        Pierre Rahul Richard Robert Stefan Thomas Tom William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна Юлия
    """.split(),
    (
        "Cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей
    """.split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics that precede a family name.
TITLES = "Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()

# Gendered suffixes of Slavic and Greek family names, in masculine, feminine pairs.
GENDERED_ENDINGS = (
    "ов ова ев ева ин ина ский ская ович овна евич евна ski ska ος ου ης η".split()
)
